"""Replacement of personal data by keyed surrogates of the same kind and form.

The same value gets the same surrogate in every document, and two values never share one: clashes
are found over all distinct values and drawn again. A surrogate keeps the length and the punctuation
of its value; card numbers keep a valid checksum, and names their script and gender.

Names are found by the title before them and replaced word by word, also where a document has one
of these words alone. So a person stays the same one under a full name, a title and a bare surname.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from periodcast.sources.scratch import checkpoint_root

#: Titles before a name, by the gender that they tell.
MALE_TITLES = "Mr|Herr|Monsieur|Señor|Sr|господин"
FEMALE_TITLES = "Mrs|Ms|Miss|Frau|Madame|Mme|Mlle|Señora|Sra|госпожа"
OTHER_TITLES = "Dr|Prof"
TITLE = rf"(?<!\p{{L}})(?:{MALE_TITLES}|{FEMALE_TITLES}|{OTHER_TITLES})\.?\s"
SECRET_LABEL = r"(?<!\p{L})(?i:token|secret|password|passwd|api[_-]?key)\s{0,3}[=:]\s{0,3}[\"']?"
#: Country codes as they are given out: +1 and +7, then those of two digits, then the others.
COUNTRY = r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{1,3})"
#: A large number such as 120 000 000; only a label before it makes it a telephone number.
GROUPED = r"\d{3}(?:(?: \d{3})+|(?:\.\d{3})+)(?![ .-]?\d)"
#: A book number of 13 digits; cards do not begin like that.
BOOK = r"97[89](?:[ -]?\d){10}(?![ -]?\d)"
#: Telephone numbers, with or without signs between the digits. Numbers have 15 digits at most, those under +1 have 11.
PHONE = "|".join([
    r"\+1(?:[ .-]?\(?\d\)?){10}(?!\d)",
    r"(?<!\d)(?:\([2-9]\d\d\)[ .-]{0,3}|[2-9]\d\d[ .-])\d{3}[ .-]\d{4}(?!\d)",
    r"\+\d(?:[ ./-]?\(?\d\)?){6,14}(?!\d)",
    r"(?<!\d)\(\d{2,5}\)(?:[ ./-]{0,3}\d){5,10}(?!\d)",
    r"(?<!\d)\(\d{2,4}\)(?:[ .-]\d{2}){2}(?!\d)",
    r"(?<![\d.,])0[1-9](?:(?: \d\d){4}|(?:\.\d\d){4}|(?:-\d\d){4})(?!\d)",
    r"(?<![\d.,])0\d{2,4}[ /-](?=(?:[ -]?\d){5,9}(?!\d))\d{3,9}(?:[ -]\d{2,6}){0,3}(?!\d)",
    rf"(?<!\d)(?<!\d[.-])(?!{GROUPED})\d{{3}}(?:[ .-]\d{{2,4}}){{2,4}}(?!\d)",
    r"(?<!\d)(?=\d)(?<=(?i:tel|phone|fax|mobile)[.:]? ?)\d{3}(?:[ .]\d{3}){2}(?!\d)",
])
HEX_GROUP = "[0-9a-fA-F]{1,4}"
#: What is replaced, in the order in which the kinds are tried at each place.
KINDS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+",
    "secret": SECRET_LABEL + r"[^\s\"']{6,}+",
    "hexadecimal key": r"(?<![\p{L}\p{N}])[0-9a-fA-F]{32,}+(?![\p{L}\p{N}])",
    "account": r"(?<![\p{L}\p{N}])[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![\p{L}\p{N}])",
    "address": r"(?<![\d.])(?:(?:0|[1-9]\d{0,2})\.){3}(?:0|[1-9]\d{0,2})(?!\.?\d)",
    "long address": rf"(?<![\p{{L}}\p{{N}}:.])(?=[a-fA-F:]*\d)(?:(?:{HEX_GROUP}:){{7}}{HEX_GROUP}|(?:{HEX_GROUP}:){{1,6}}(?::{HEX_GROUP}){{1,6}})(?![\p{{L}}\p{{N}}:])",
    "card": rf"(?<!\d)(?!{BOOK})\d(?:[ -]?\d){{12,18}}(?!\d)",
    "phone": PHONE,
    "name": TITLE + r"\p{Lu}[\p{L}'-]++(?:\s\p{Lu}[\p{L}'-]++){0,2}",
}
#: Names are looked for by their words, which differ from document to document.
NAMELESS = "|".join(f"(?:{pattern})" for kind, pattern in KINDS.items() if kind != "name")
#: A word of a name, without a genitive ending.
NAME_WORD = r"\p{Lu}(?:'\p{Lu})?\p{L}+(?:['-]\p{Ll}\p{L}{2,})*"
#: Before a word of a name, to tell its gender like a title of the text.
MAN, WOMAN = "Mr. ", "Ms. "
MARK = r"^M[rs]\. "
#: A text without this has nothing to replace; it is much quicker to look for.
HINT = rf"[0-9@]|[=:]|{TITLE}"
#: The part of a match that stays: a title, a label or a country code.
HEAD = rf"^(?:{TITLE}|{SECRET_LABEL}|{COUNTRY})"
#: Attempts at a free surrogate of the same length.
SAME_LENGTH_ATTEMPTS = 4
LETTERS = {"latin": ("bdfgklmnprstvz", "aeiou", "a"), "cyrillic": ("бвгдклмнпрстз", "еиоу", "а")}


def _drawn(seed: Column, place: Column, choices: str) -> Column:
    """One of ``choices``, fixed by the seed and the place."""
    number = F.pmod(F.xxhash64(seed, place), F.lit(len(choices))).cast("int")
    return F.substring(F.lit(choices), number + 1, F.lit(1))


def _kind(match: Column) -> Column:
    tests = [F.when(match.rlike(f"^(?:{pattern})$"), F.lit(kind)) for kind, pattern in KINDS.items()]
    return F.coalesce(*tests, F.lit("number"))


def _luhn_sum(number: Column) -> Column:
    digits = F.split(F.reverse(F.regexp_replace(number, r"\D", "")), "")

    def weight(digit: Column, i: Column) -> Column:
        doubled = digit.cast("int") * 2
        return F.when(i % 2 == 0, digit.cast("int")).otherwise(doubled - F.when(doubled > 9, 9).otherwise(0))

    return F.aggregate(F.transform(digits, weight), F.lit(0), lambda a, b: a + b)


def _same_form(value: Column, seed: Column, kind: Column) -> Column:
    """Each digit and letter of the value replaced by a drawn one of its sort."""

    def replaced(sign: Column, i: Column) -> Column:
        return (
            F.when(sign.rlike("[0-9]"), _drawn(seed, i, "0123456789"))
            .when((kind == "long address") & sign.rlike("[a-fA-F]"), _drawn(seed, i, "abcdef"))
            .when((kind == "hexadecimal key") | ((kind == "secret") & value.rlike("^[0-9a-f]+$")), _drawn(seed, i, "abcdef"))
            .when(sign.rlike(r"\p{Lu}"), _drawn(seed, i, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
            .when(sign.rlike(r"\p{L}"), _drawn(seed, i, "abcdefghijklmnopqrstuvwxyz"))
            .otherwise(sign)
        )

    return F.array_join(F.transform(F.split(value, ""), replaced), "")


def _name(value: Column, head: Column, seed: Column) -> Column:
    """A made-up name of the same length and script; female ones end in a, male ones do not."""

    def in_script(script: str) -> Column:
        consonants, vowels, female_end = LETTERS[script]

        def replaced(sign: Column, i: Column) -> Column:
            last = ~F.substring(value, i + 2, F.lit(1)).rlike(r"\p{L}")
            letter = (
                F.when(last & head.rlike(f"^(?:{FEMALE_TITLES})\\b"), F.lit(female_end))
                .when(last | (i % 2 == 0), _drawn(seed, i, consonants))
                .otherwise(_drawn(seed, i, vowels))
            )
            return F.when(~sign.rlike(r"\p{L}"), sign).when(sign.rlike(r"\p{Lu}"), F.upper(letter)).otherwise(letter)

        return F.array_join(F.transform(F.split(value, ""), replaced), "")

    return F.when(value.rlike(r"\p{IsCyrillic}"), in_script("cyrillic")).otherwise(in_script("latin"))


def surrogate(match: Column, key: str, attempt: Column) -> Column:
    """The surrogate of a match under a secret key; another attempt gives another one."""
    head, kind = F.regexp_extract(match, HEAD, 0), _kind(match)
    value = F.substring(match, F.length(head) + 1, F.length(match))
    seed = F.sha2(F.concat_ws("\x00", F.lit(key), F.lower(value), attempt.cast("string")).cast("binary"), 256)
    drawn = _same_form(value, seed, kind)
    unchecked = F.concat(F.regexp_replace(drawn, r"\d$", ""), F.lit("0"))
    digit = F.pmod(10 - _luhn_sum(unchecked) % 10, F.lit(10)).cast("string")
    octet = [F.pmod(F.xxhash64(seed, F.lit(i)), F.lit(254)) + 1 for i in range(4)]
    new = (
        F.when(kind == "email", F.regexp_replace(drawn, r"[^.@]+$", "example"))  # no one can own that domain
        .when((kind == "card") & (_luhn_sum(value) % 10 == 0), F.concat(F.regexp_replace(drawn, r"\d$", ""), digit))
        .when(kind == "address", F.concat_ws(".", *octet))
        .when(kind == "name", _name(value, head, seed))
        .otherwise(drawn)
    )
    # short values leave little choice: later attempts add signs, so that free surrogates never run out
    signs = F.when(value.rlike(r"^[\d\W]+$"), F.translate(seed, "abcdef", "123456")).otherwise(F.translate(seed, "0123456789", "ghjklmnprs"))
    return F.concat(head, new, F.substring(signs, F.lit(1), F.greatest(attempt - SAME_LENGTH_ATTEMPTS, F.lit(0))))


def _words_of_names(names: Column) -> Column:
    """The distinct words of names with titles."""
    return F.array_distinct(F.flatten(F.transform(names, lambda name: F.regexp_extract_all(F.regexp_replace(name, f"^{TITLE}", ""), F.lit(NAME_WORD), F.lit(0)))))


def with_matches(documents: DataFrame, text: str) -> DataFrame:
    """Add ``pattern``, what is replaced in each text, and ``matches``, with marks before the words of names.

    A word of a name is replaced wherever it stands with a capital. If the text also has it in lower
    case and it never follows a title, it is replaced only within a sentence: it may be a common
    word that begins the next one.
    """
    whole = F.col(text)
    named = documents.withColumn("names", F.when(whole.rlike(TITLE), F.regexp_extract_all(whole, F.lit(KINDS["name"]), F.lit(0))))

    def titled(titles: str) -> Column:
        return _words_of_names(F.filter("names", lambda name: name.rlike(rf"^(?:{titles})\b")))

    first = F.transform("names", lambda name: F.regexp_extract(name, f"^{TITLE}({NAME_WORD})", 1))
    parted = named.withColumns({"words": _words_of_names(F.col("names")), "first": first, "men": titled(MALE_TITLES), "women": titled(FEMALE_TITLES)})
    common = F.filter("words", lambda word: ~F.array_contains("first", word) & F.rlike(whole, F.concat(F.lit(r"(?<!\p{L})"), F.lower(word), F.lit(r"(?!\p{L})"))))
    female = F.array_union("women", F.filter("words", lambda word: word.rlike("[aая]$")))
    judged = parted.withColumns({"common": common, "women": F.array_except(female, "men")})

    def any_of(words: Column) -> Column:
        longest_first = F.array_join(F.sort_array(words, asc=False), "|")
        return F.when(F.size(words) > 0, F.concat(F.lit(r"(?<![\p{L}\p{N}])(?:"), longest_first, F.lit(r")(?![\p{L}\p{N}])")))

    within = F.concat(F.lit(r"(?<=[\p{L},;][\s-])"), any_of(F.col("common")))
    pattern = F.concat_ws("|", F.lit(NAMELESS), any_of(F.array_except("words", "common")), within)
    found = F.when(whole.rlike(HINT), F.regexp_extract_all(whole, F.col("pattern"), F.lit(0)))

    def marked(match: Column) -> Column:
        mark = F.when(F.array_contains("women", match), F.lit(WOMAN)).otherwise(F.lit(MAN))
        return F.when(F.array_contains("words", match), F.concat(mark, match)).otherwise(match)

    matched = judged.withColumn("pattern", pattern).withColumn("matches", found)
    with_marks = F.when(F.col("names").isNull(), F.col("matches")).otherwise(F.transform("matches", marked))
    return matched.withColumn("matches", with_marks).drop("names", "words", "first", "men", "women", "common")


def redrawn_surrogates(matches: DataFrame, key: str) -> DataFrame | None:
    """Rows (``match``, ``surrogate``) for the distinct matches whose first surrogate was not free.

    A surrogate is free if no other match has it and it does not stand in the texts itself. Matches
    with the lowest attempt keep theirs, the first in order among equals; the others draw again.
    """
    known = matches.distinct().select("match", F.lit(0).alias("attempt"), surrogate(F.col("match"), key, F.lit(0)).alias("surrogate")).checkpoint()
    while True:
        holder = known.groupBy("surrogate").agg(F.min(F.struct("attempt", "match")).alias("holder"), F.count("*").alias("holders"))
        taken = holder.where("holders > 1").select("surrogate", F.col("holder.match").alias("owner"))
        clashes = known.join(taken, "surrogate").where("match <> owner").select("match")
        real = known.join(known.select(F.col("match").alias("surrogate")), "surrogate", "left_semi").select("match")
        again = clashes.unionByName(real).distinct().withColumn("again", F.lit(1)).checkpoint()
        if again.isEmpty():
            break
        attempt = F.col("attempt") + F.coalesce("again", F.lit(0))
        moved = known.join(again, "match", "left").withColumn("attempt", attempt)
        new = F.when(F.col("again") == 1, surrogate(F.col("match"), key, F.col("attempt"))).otherwise(F.col("surrogate"))
        known = moved.select("match", "attempt", new.alias("surrogate")).checkpoint()
    redrawn = known.where("attempt > 0").select("match", "surrogate")
    return None if redrawn.isEmpty() else redrawn


def replace_personal_data(documents: DataFrame, key: str, row_key: str = "doc_id", text: str = "text") -> DataFrame:
    """Replace personal data in each whole text; adds ``n_replaced``, replacing a column of that name.

    A name of several words counts once in ``n_replaced``.

    ``key`` is a secret: whoever has it can tell whether a guessed value belongs to a surrogate. A
    null text stays null, and a text without personal data is unchanged.
    """
    checkpoint_root(documents.sparkSession)
    documents = documents.drop("n_replaced")
    searched = with_matches(documents.select(F.col(row_key).alias("row"), F.col(text).alias("text")), "text")
    found = searched.select("row", F.explode("matches").alias("match")).checkpoint()
    redrawn = redrawn_surrogates(found.select("match"), key)
    first = F.transform("matches", lambda match: surrogate(match, key, F.lit(0)))
    others = F.struct(*[F.col(f"`{name}`") for name in documents.columns if name != text])
    marked = with_matches(documents.select(F.col(row_key).alias("id"), F.col(text).alias("text"), others.alias("others")), "text")
    if redrawn is None:
        chosen = marked.withColumn("surrogates", first)
    else:
        pairs = found.join(redrawn, "match").distinct().groupBy("row").agg(
            F.map_from_entries(F.collect_list(F.struct("match", "surrogate"))).alias("redrawn"))
        joined = marked.join(pairs, F.col("id") == F.col("row"), "left").drop("row")
        second = F.zip_with("matches", first, lambda match, new: F.coalesce(F.element_at("redrawn", match), new))
        chosen = joined.withColumn("surrogates", F.when(F.col("redrawn").isNull(), first).otherwise(second)).drop("redrawn")
    parted = chosen.withColumn("between", F.when(F.size("matches") > 0, F.split("text", F.col("pattern"))))
    unmarked = F.transform("surrogates", lambda new: F.regexp_replace(new, MARK, ""))
    rebuilt = F.array_join(F.zip_with("between", unmarked, lambda kept, new: F.concat(kept, F.coalesce(new, F.lit("")))), "")

    def goes_on(kept: Column, i: Column) -> Column:
        """Whether a name goes on after the white space or hyphen ``kept``."""
        return kept.rlike(r"^[\s-]$") & F.get("matches", i - 1).rlike(MARK) & F.get("matches", i).rlike(MARK)

    count = F.size("matches") - F.size(F.filter("between", goes_on))
    new_text = F.coalesce(rebuilt, F.col("text"))
    columns = [new_text.alias(text) if name == text else F.col(f"others.`{name}`") for name in documents.columns]
    return parted.select(*columns, F.coalesce(count, F.lit(0)).alias("n_replaced"))

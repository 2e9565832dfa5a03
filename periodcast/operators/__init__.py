"""DataFrame-to-DataFrame operators; each module groups one stage of the jobs."""

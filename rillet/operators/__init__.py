"""DataFrame-to-DataFrame operators: windows, ranking, ordered scans, lateness,
timers, sequence matching, changelogs, de-duplication and sketches."""

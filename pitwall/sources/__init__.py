"""Sources and sinks: the landed archive, the feeds' documents and session
files, and the season-partitioned lake."""

"""DataFrame -> DataFrame operators: events, count windows, reports, rollups, profiles, quality."""

"""Writers: table appends, CSV, partitioned archives, topic publishing and keyed upserts."""

"""DataFrame-to-DataFrame operators: release merging, panel and rankings, hotspots, models,
report, place and firearm tables, keyed upserts and revisions, data-quality views."""

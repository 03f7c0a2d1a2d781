"""Jobs wired end to end: DataFrame flows and table-folder entry points."""

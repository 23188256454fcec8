"""Jobs: compositions of operators over one data folder, each a function of (spark, folder)."""

"""End-to-end jobs over named tables, one function (spark, data_dir) per job."""

"""Named jobs over a folder of tables: one function (spark, folder) per job."""

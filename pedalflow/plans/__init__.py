"""Jobs over a folder of feed tables, one function per report or pipeline.

Every job takes ``(spark, folder)``: ``folder`` holds the feed's Parquet
tables (trip_records, trip_files, station_csv, registry_schemas,
enriched_records). Jobs that publish, checkpoint or quarantine write below
the session's checkpoint folder and return what they wrote, read back.
"""

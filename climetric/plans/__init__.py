"""Named jobs over an archive folder (one Parquet table per source).

Every job takes ``(spark, folder)`` and returns a DataFrame; jobs that save
outputs also take ``out_dir`` (a fresh folder under the session's shared
checkpoint or warehouse location when omitted).
"""

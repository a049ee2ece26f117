"""runnel: Spark jobs for climate time series, road-sensor event streams and link graphs.

Every operator is a DataFrame -> DataFrame function (compose them with
``df.transform``); ``runnel.plans`` holds the end-to-end jobs that read a folder
of Parquet tables, and ``runnel.streaming`` the Structured Streaming forms.
"""

from runnel.session import configure, shared_dir

__all__ = ["configure", "shared_dir"]

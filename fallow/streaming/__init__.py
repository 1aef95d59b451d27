"""Structured Streaming jobs that keep campaign results up to date between snapshots.

New rows arrive as Parquet files in ``<inbox>/<table>/``. A loan can arrive months late and still
determine whether an account may be erased, so no job uses a watermark or drops late data.
"""

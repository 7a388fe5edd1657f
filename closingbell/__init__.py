"""closingbell: an end-of-day equity price warehouse built on Spark.

Raw vendor documents (price histories, daily price files, company listings,
universe lists and constituent web pages) are validated, deduplicated and loaded
into typed staging tables, a star schema and a trailing-returns mart.  Every
step is a DataFrame transformation; the persisting pipelines in
``closingbell.plans`` write Parquet tables under a warehouse root and are safe
to rerun.
"""

from closingbell.session import prepare_session

__all__ = ["prepare_session"]

"""Record linkage and people-data preparation on Spark.

The package turns messy delimited people files from three source systems into
staging tables, a quarantine log and canonical person tables, and offers data
quality reports, identity lookup for audio uploads, a classification work-list
and incremental (streaming) ingest on top of them.

Layout:

- ``sources``   readers for landed file lines, uploads and model replies
- ``functions`` column expressions (normalizers, CSV field split, reply parsing)
- ``operators`` DataFrame operators: staging, resolution, canonical tables,
                profiling, audio, classification, upserts
- ``plans``     whole jobs built from the operators (load, incremental, checks)
- ``streaming`` Structured Streaming versions of the incremental jobs
"""

__all__ = ["session"]

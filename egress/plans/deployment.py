"""Names of the deployment the release tables describe.

The destination database server holds SQL releases; the research schema
lives on one SQL server and is mirrored in one lakehouse catalog; file
releases live under one mount with a folder per storage root.
"""

DESTINATION_SERVER = "relpg-01.tre.invalid"
RESEARCH_SERVER = "cohortdb-01.tre.invalid"
RESEARCH_CATALOG = "lake_main"
RESEARCH_SCHEMA = "research"
STORE_MOUNT = "/mnt"

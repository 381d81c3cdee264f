"""Text corpus preparation for language model training: filtering, deduplication, archiving, formatting and packing.

Document operators read the ``doc_id`` and ``text`` columns. Reporting operators ignore all other columns, and filtering
operators return the input columns unchanged, so input column names cannot collide with internal ones.
The rest of the library does not depend on this package.
"""

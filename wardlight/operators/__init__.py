"""Row-level transformations from documents to encounters. All are shuffle-free and support batch and streaming."""

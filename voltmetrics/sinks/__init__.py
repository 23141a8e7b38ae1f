"""Writers: lakehouse tables replaced whole, relational tables replaced in batches."""

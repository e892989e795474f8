"""Writers for archives, hit files, datasets, documents, failure reports and texts."""

"""Table definitions: schemas, constraints, defaults and storage layout."""

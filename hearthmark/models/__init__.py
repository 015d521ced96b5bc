"""Price models: feature preparation, fitting, validation, search and storage."""

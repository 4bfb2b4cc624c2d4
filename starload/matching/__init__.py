"""Entity resolution for customers with multiple accounts, which deduplication by id cannot detect."""

"""Row-level building blocks: cleaning, keys and hashing, expectations."""

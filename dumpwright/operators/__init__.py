"""DataFrame operators: validation, selection, projection, keyed loads, audits and progress."""

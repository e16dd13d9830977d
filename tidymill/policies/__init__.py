"""Access policy exports: flattening nested documents, tracking changes and auditing permissions."""

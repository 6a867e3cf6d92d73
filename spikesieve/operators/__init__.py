"""DataFrame transformations: pipeline stages from logs to fact tables, and skew-safe operators."""

"""Reading, rebuilding and validating publisher audits."""

"""DataFrame -> DataFrame operators of the won-deal to billing flow."""

"""DataFrame -> DataFrame operators of the tick flow."""

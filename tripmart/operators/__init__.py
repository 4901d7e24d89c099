"""DataFrame -> DataFrame operators of the bronze and gold layers."""

"""DataFrame -> DataFrame operators of the order, feature and model stages."""

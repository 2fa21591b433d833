"""DataFrame transformations over many time series at once."""

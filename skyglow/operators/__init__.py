"""DataFrame -> DataFrame operators of the ingest, thinning, device, counter
and alarm stages."""

"""The star schema as pure DataFrame transformations: staging, dimensions, facts and marts."""

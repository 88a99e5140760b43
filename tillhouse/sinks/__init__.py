"""Writers for the raw zone, the processed zone and exports."""

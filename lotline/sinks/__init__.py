"""Writers for stored tables, plain files and OSM XML."""

"""DataFrame operators: raster runs, spatial joins, polygons, components, logs."""

"""DataFrame operators: spatial matching, ordered scans, geofence and density."""

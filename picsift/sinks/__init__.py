"""Writers: image store, manifest exports and annotation sheets."""

"""Writers: versioned tables published atomically, and WKB export of layers."""

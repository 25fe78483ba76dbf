"""Generic DataFrame transformations that avoid sending a whole key or group to a single task."""

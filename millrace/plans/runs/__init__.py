"""Pipeline orchestration across all layers: the daily run, trial builds and failure drills."""

"""Input table readers and atomic output writers that keep results consistent if a job is interrupted."""

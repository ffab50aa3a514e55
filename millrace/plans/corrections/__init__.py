"""Update stored tables with late-arriving rows and re-exported shards."""

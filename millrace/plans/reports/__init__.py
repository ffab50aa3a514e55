"""Reports on spend and revenue by channel."""

"""The campaign list and its version history, campaign spend and campaign performance."""

"""Session behaviour analysis: funnels, landing pages, cart abandonment and bot detection."""

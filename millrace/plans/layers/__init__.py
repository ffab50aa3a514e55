"""The warehouse's three layers: raw loads, cleaned sessions and spend, and daily fact tables."""

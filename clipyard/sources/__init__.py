"""Parse raw API responses into typed, validated rows."""

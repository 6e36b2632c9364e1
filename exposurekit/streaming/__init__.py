"""Streaming jobs: exposures and watermarked daily counts from an event stream."""

"""A Spark data warehouse and analytics library for video-channel data.

Raw API responses from the landing zone are validated and loaded into five tables (channels,
playlists, playlist entries, videos and comments) that feed reports, streaming jobs and ML models.
"""

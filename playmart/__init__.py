"""playmart: a Spark star-schema warehouse for music-listening data.

Loads a JSON song catalogue and JSON Lines listening logs into five Parquet
tables (songplays, users, songs, artists, time), in one batch or as restartable
streams, and answers audience and listening-pattern questions over them.
"""

__version__ = "0.1.0"

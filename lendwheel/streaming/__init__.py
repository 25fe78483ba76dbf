"""Streaming jobs that update stored tables as files arrive in an input table's directory.

Late data is never dropped, and results do not depend on micro-batch boundaries or restarts. By
default, a job processes all available data and then stops; see ``runner.Pacing``.
"""

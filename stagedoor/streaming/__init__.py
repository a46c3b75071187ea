"""Tables maintained incrementally with Structured Streaming.

An attendance claim can arrive decades after its show, so streams use no watermarks and never drop
late data. Each job runs on a schedule: it processes all available data, checkpoints and stops.
"""

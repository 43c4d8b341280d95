"""Tables updated by Structured Streaming as reviews arrive."""

"""Report folders of text lines."""

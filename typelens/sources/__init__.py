"""Readers for keypress logs, layouts, keymaps and exported counts; CSV sinks."""

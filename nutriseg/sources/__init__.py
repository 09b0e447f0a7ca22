"""Reading and writing tables, exports, keyed stores, text and models."""

"""Text corpus preprocessing for language model training. The rest of the library does not depend on this package."""

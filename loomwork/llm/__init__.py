"""Jobs that prepare text for language-model training, from raw pages to packed token sequences."""

"""Statistical and machine learning models of defects and inspection times."""

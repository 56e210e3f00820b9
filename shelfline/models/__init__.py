"""Models trained on the flat table: category classification, price elasticity and product segmentation."""

"""Machine learning jobs: risk, delay and demand prediction, classification and segmentation."""

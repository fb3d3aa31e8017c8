"""Models trained on chain data: gas and failure prediction, wallet segmentation, type inference and outlier detection."""

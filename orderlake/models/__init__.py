"""Purchase models: segmentation, churn, spend, demand, lifetime value and promotions."""


class NotConvergedError(RuntimeError):
    """Raised when an iterative fit does not converge within its iteration limit."""

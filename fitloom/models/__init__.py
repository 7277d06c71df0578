"""Training and scoring for dense networks, boosted trees and field-aware factorization machines."""

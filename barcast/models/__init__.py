"""Training, persistence and scoring for three regressors: random forest, boosted trees and neural network."""

from stockwright.cli import main

main()

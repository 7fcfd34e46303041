from dewline.cli import main

main()
